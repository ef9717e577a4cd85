"""Jobs that decode, recover, compact and replay the topic's retained messages."""
