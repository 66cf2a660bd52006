"""pitwall: a layered motor-racing results lakehouse on Spark.

Landing feeds (eight dated batches of circuits, races, constructors, drivers,
results, qualifying, pit stops and lap times) are validated, cleaned and folded
into a processed layer, widened into presentation tables (race results, season
standings, era-neutral scores) and summarised by reports.  Everything is
expressed with the DataFrame API so Catalyst plans it and the work scales with
the cluster.
"""

__version__ = "0.1.0"
