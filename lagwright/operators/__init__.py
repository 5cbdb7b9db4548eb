"""DataFrame transformations and distributed model fitting used to build the jobs."""
