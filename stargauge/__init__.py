"""stargauge: Spark jobs that track the health and momentum of open-source ML repositories.

The package turns landed search results, README fetches and repository tables into a
scored repository table and answers the dashboard's questions about it (leaderboards,
rising stars, category breakdowns, search, comparisons and detail pages) as DataFrame
plans. Every job takes its inputs as DataFrames or folder paths and its notion of "now"
as an explicit ``as_of`` argument, so runs are reproducible.
"""

__version__ = "0.1.0"
