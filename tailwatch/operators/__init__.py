"""DataFrame-to-DataFrame transformations. Writing the results is handled by `jobs`."""
