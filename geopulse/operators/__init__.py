"""DataFrame operators: ingest, filters, facets, histograms, store, spatial, feed."""
