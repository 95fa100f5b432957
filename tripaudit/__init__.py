"""Trip audit on Spark.

Composable DataFrame operators that unify monthly trip files of two fleets,
impute a missing month, flag implausible trips with ordered rules, and
measure how a zone surcharge plays out: compliance, volumes, border
drop-offs, speed, implied tips and sensitivity to rain.
"""

__version__ = "0.1.0"
