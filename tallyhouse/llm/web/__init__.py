"""Web archiving, URL filtering and main text extraction."""
