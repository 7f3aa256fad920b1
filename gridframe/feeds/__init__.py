"""Feed formats and readers. Each reader parses landed files into typed rows and performs no writes."""
