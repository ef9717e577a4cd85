"""Health monitoring for the service, the topic and the consumer."""
