"""Statistical models of delays, cancellations and traffic, fitted from aggregates."""
