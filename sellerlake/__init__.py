"""sellerlake: marketplace seller analytics as composable Spark DataFrame jobs.

Raw marketplace landings (finance reports, catalogue captures, shipments,
returns, stock, advertising statistics, user uploads) become one signed
ledger, a star of facts and dimensions, five marts, and explainable price,
promotion and ad-bid decisions plus data-quality alerts.  Every job is a
function from DataFrames to DataFrames so that Catalyst plans it whole.
"""

__version__ = "0.1.0"
