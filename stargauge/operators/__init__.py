"""DataFrame -> DataFrame operators: cleaning, ranking, scoring, discovery, README reuse, upsert."""
