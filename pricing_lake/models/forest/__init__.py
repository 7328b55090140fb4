"""Random forests for large datasets, trained level by level from histograms of binned rows."""
