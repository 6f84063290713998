"""DataFrame -> DataFrame operators for the silver and gold layers and for profiling."""
