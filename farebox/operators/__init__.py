"""DataFrame operators: reporting, network, fare rules and settlement."""
