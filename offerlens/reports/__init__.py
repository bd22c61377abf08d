"""Reports on data quality, exposure, funnels and cohort comparisons."""
