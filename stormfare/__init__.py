"""stormfare: taxi-trip and hourly-weather analytics on Spark.

Trips and weather readings arrive as keyed JSON messages. They are landed as
raw (bronze) tables, cleaned, validated, deduplicated and joined to the weather
of their pickup hour (silver), and summarised into marts (gold) that show where
fares rise in bad weather, together with dashboard reports and data-quality
checks.

Every operator is a function from DataFrames to a DataFrame, built from Spark's
own DataFrame and Structured Streaming API so that Catalyst plans the work.
Input and output locations are parameters; nothing collects table data to the
Spark driver.
"""

__version__ = "0.1.0"
