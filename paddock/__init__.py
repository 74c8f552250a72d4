"""paddock: a Spark lake for motor-racing results.

Raw deliveries of eight feeds (circuits, races, constructors, drivers, results,
pit stops, lap times, qualifying) are loaded into typed, audited Parquet tables,
joined into one reporting table, rolled up into season standings and analysed.

Layout:

- ``paddock.sources``: feed declarations and the two raw layouts (dated
  delivery folders of CSV/JSON files, or one Parquet archive per feed).
- ``paddock.functions``: column expressions (names, timestamps, lap times, audit).
- ``paddock.operators``: reusable DataFrame operators (latest delivery, ranking,
  standings, dominance).
- ``paddock.plans``: the batch jobs and analyses.
- ``paddock.streaming``: the same loads driven by Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
