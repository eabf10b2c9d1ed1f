"""tillpoint: commerce analytics on Spark DataFrames.

Four families of jobs share one set of building blocks:

* retail sales and inventory reports for a toy-store chain (``plans.retail``),
* spend and RFM segmentation of shopping-mall invoices (``plans.customers``),
* app-store catalogue analysis (``plans.apps``),
* cleaning of a raw, all-text web-shop order feed (``plans.cleaning``),

plus table loading and export (``sources``), reusable column functions
(``functions``), relational operators (``operators``) and Structured
Streaming versions of the incremental jobs (``streaming``).

Every job is a DataFrame plan built from built-in Spark expressions, so
Catalyst prunes columns, pushes filters into the Parquet scans and runs the
work in whole-stage generated code.
"""

__version__ = "0.1.0"
