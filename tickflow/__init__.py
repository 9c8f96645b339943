"""tickflow: a Spark-native lakehouse for streams of crypto price ticks.

Quote snapshots arrive as JSON messages on a log. tickflow lands them as flat
raw rows, refines them into bronze, silver and gold layers, derives hourly lag
features, forecasts each asset's next-hour price with a regression forest and
keeps live intraday figures current, all as DataFrame operators that Spark
plans, partitions and runs.

Subpackages:
    sources    readers and writers for tables, layers and message logs
    functions  column expressions: payload decoding, time parsing, report text
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs over a set of input tables
    streaming  Structured Streaming versions of the landing and live jobs
"""

__version__ = "0.1.0"
