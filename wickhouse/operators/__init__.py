"""DataFrame transformations shared by the load, audit and analytics jobs."""
