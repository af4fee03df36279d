"""roadpulse: Spark jobs over road-segment speed readings.

The library turns raw speed readings, a segment-to-road lookup and traffic
volume counts into reports: when each segment first stood at or above a
speed-percentage threshold and for how long, plus profiles, quality checks,
episode detection, streaming variants and small models built on the same
cleaning rules.  Every job is a chain of DataFrame operations that Spark plans
and distributes; nothing passes whole through the driver.
"""

__all__ = ["schemas", "session"]
