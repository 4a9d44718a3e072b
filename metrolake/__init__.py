"""metrolake: a Spark-native batch lakehouse for city mobility data.

Raw taxi trips, hourly weather, air-quality readings and a zone lookup are
ingested under declared contracts, bad rows are quarantined with the reasons
they failed, the rest are joined into one enriched trip table, and demand is
analysed by zone, time, weather and pollution.  Summary products are
materialized with a build log.  Everything runs as DataFrame plans so that
Catalyst and adaptive execution choose the physical strategy.
"""

__version__ = "0.1.0"
