"""DataFrame transformations: cleaning, matching, intervals, cohorts and ranking."""
