"""tarmac: airline disruption analytics on Spark DataFrames.

The package turns raw feed messages (disruption events, flight schedules,
passenger manifests, hotel and ground transport snapshots) into typed tables,
enriches disruption events with the passengers who need help, compares
scheduled with actual arrivals, raises connection alerts for diverting
flights, and exports search documents.  Batch and streaming jobs share the
same column expressions.

Layout:
    sources/    reading and writing tables, files, topics, registry JSON, index documents
    functions/  column expressions (strict time parsing, JSON type checks, text cleanup)
    operators/  DataFrame -> DataFrame transformations, one module per subject
    plans/      jobs that read the feed tables from a folder and run the operators
    streaming/  the same logic as Structured Streaming queries with keyed sinks
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
