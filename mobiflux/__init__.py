"""mobiflux: regional mobility, population and health-series integration on Spark.

Raw extracts (CSV files and ZIP archives, or stored tables of their lines) are
cleaned into typed tables, region identifiers are reconciled through a province
crosswalk, and province-level flows, transition matrices and derived analytics
are computed as DataFrame plans.
"""

__version__ = "0.1.0"
