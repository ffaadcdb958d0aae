"""railpulse: transit-reliability analytics on Spark.

Landed JSON responses of three feeds (line status, arrival predictions and
station disruptions) become append-only raw tables; staged views clean them;
marts summarise line health per hour, line trends per day and station
reliability; report functions shape the datasets behind an operations
dashboard. Everything is expressed with DataFrame operators so that Catalyst
plans it and the work spreads across a cluster.
"""

__version__ = "0.1.0"
