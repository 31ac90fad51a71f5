SELECT _id AS doc_id, "timestamp", "level", "service", "path", "status", "latencyMs", "msg", "userId", "host", "ip", "requestId", "sessionId"
  FROM log_documents
