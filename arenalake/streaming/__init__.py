"""Live tables maintained by Structured Streaming. Late-arriving records are never dropped."""
