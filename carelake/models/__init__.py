"""Models trained on the warehouse and the question log, persisted for later scoring."""
