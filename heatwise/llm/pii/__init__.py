"""PII detection and redaction: generators produce candidate spans, and gradient-boosted trees classify them."""
