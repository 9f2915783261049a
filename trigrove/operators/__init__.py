"""DataFrame-in, DataFrame-out operators over trigram records and count tables."""
