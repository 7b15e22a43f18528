"""DataFrame-to-DataFrame operators: claim versions, patients, labels, duplicates,
provider features, the provider graph, profiles, time series and distributions."""
