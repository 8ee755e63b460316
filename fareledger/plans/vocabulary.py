"""Status names and the reporting currency."""

# Canonical booking statuses. The `status_codes` lookup maps feed-specific codes to these.
CONFIRMED = "CONFIRMED"
CANCELLED = "CANCELLED"
PENDING = "PENDING"

# Payment gateway statuses. Only CAPTURED and REFUNDED transfer funds.
CAPTURED = "CAPTURED"
REFUNDED = "REFUNDED"
FAILED = "FAILED"

REPORTING_CURRENCY = "PKR"
