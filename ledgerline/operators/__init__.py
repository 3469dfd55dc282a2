"""DataFrame-to-DataFrame steps of the loader: enrich, validate, project, deduplicate,
cap, replace, and the audits around them."""
