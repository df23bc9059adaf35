"""DataFrame -> DataFrame operators that the load plans are composed from."""
