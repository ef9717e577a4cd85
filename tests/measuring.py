"""Helpers for inspecting the stage metrics and executed plans of a Spark action."""

# The test session retains at most ten queries and evicts the oldest asynchronously.
MAX_RETAINED_PLANS = 8


def count_rows_read_and_shuffled(spark, action):
    """Run ``action`` and return its total input and shuffle write record counts."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    # Beyond 1,000 stages, Spark evicts skipped stages first. They read no rows, so totals still hold.
    assert len(stage_ids) < 500
    retained_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in retained_ids
    ]
    return sum(s.inputRecords() for s in stages), sum(
        s.shuffleWriteRecords() for s in stages
    )


def capture_executed_plans(spark, action):
    """Run ``action`` and return the final plan operators of its latest queries, one per line."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids():
        listener_bus.waitUntilEmpty()
        return {query.executionId() for query in as_list(store.executionsList())}

    previous_ids = get_execution_ids()
    action()
    graphs = map(
        store.planGraph,
        sorted(get_execution_ids() - previous_ids)[-MAX_RETAINED_PLANS:],
    )
    return "\n".join(
        node.desc() for graph in graphs for node in as_list(graph.allNodes())
    )
