"""Models that impute missing currencies and fares, predict cancellations and forecast demand.

Models are trained with aggregations and applied with joins. Sums are exact, so results don't depend on
partitioning. Each job trains on bookings before a cutoff and logs evaluation metrics for those after it.
"""
