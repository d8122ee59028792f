"""linkfuse: record linkage and data fusion of company feeds on Spark.

Three feeds describe companies: social pages (F), map listings (G) and crawled
websites (W).  The library validates their web domains, links records that share
a domain (keeping listings on shared domains apart), resolves name, category,
phone and location by agreement between sources with a source priority for
conflicts, and scores every merged record by how complete and corroborated it is.

Every operator is a DataFrame transformation made of Spark's own expressions, so
the same code runs on a laptop or a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
