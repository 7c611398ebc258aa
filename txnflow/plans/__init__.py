"""Jobs that read tables by name from a folder, run the operators and return or write results."""
