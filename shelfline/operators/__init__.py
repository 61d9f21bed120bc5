"""``DataFrame -> DataFrame`` transforms: cleaning, enrichment, reports and checks."""
