"""Models trained on warehouse data using MLlib or plain aggregations."""
