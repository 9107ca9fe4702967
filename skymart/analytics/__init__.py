"""Traffic, delay, cancellation and aircraft analytics beyond the standard reports."""
