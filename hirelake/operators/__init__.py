"""DataFrame -> DataFrame operators for postings."""
