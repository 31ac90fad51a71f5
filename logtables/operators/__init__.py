"""DataFrame -> DataFrame operators over topic records, history documents, stored logs and metrics."""
