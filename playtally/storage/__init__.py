"""Storage for job output: the cluster's shared folder, versioned folders and catalog tables."""
