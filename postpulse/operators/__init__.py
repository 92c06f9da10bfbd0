"""DataFrame-to-DataFrame operators: flags, scores, reports and summaries."""
