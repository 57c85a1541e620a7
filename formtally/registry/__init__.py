"""External registry management: file ingestion, key validation and company matching."""
