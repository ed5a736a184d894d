"""DataFrame-to-DataFrame jobs of the warehouse: model, ranking, reports, reshaping, estimates, workloads."""
