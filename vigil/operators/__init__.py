"""DataFrame operators: rollup, baselines, scoring, reports and findings."""
