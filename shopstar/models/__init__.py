"""Models learned from the warehouse: demand, cancellation risk, segments and recommendations."""
