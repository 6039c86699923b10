"""tillroll: customer segmentation, SMS campaign and purchase-prediction jobs on Spark.

Shops upload order exports from several sales channels; this library maps them to one
canonical layout, validates and deduplicates them into a per-tenant order master, cuts
customer segments, builds and dispatches message campaigns, attributes delivery, clicks
and purchases back to each recipient, keeps a contact ledger, and fits BG/NBD and
Gamma-Gamma models to decide whom to contact next.

Everything is expressed with the DataFrame API so that Catalyst and AQE plan the work;
see the README for the module map.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
