"""Mobile-network traffic analytics on Spark.

Devices report usage through antennas as JSON messages on a topic. This package
decodes those messages, archives them by hour, joins them to the user table and
computes byte totals per antenna, device, e-mail and application in five-minute
streaming windows (speed layer) and hourly batch runs (batch layer), together
with quota breaches, data-quality reports and antenna telemetry state.

Every transformation is a DataFrame -> DataFrame function built from Spark SQL
expressions, so one definition serves batch DataFrames and streaming ones.
"""

__version__ = "0.1.0"
