"""comanda: a Spark-native dimensional warehouse for a restaurant chain.

Raw order, sale and staff sheet rows are landed, cleaned and translated into an
operational store, modelled as a star schema with surrogate keys, and published
as sales, operations and workforce marts, with declarative data-quality checks
on every layer.  Everything is expressed with the DataFrame API so Catalyst and
adaptive execution choose the physical plan.
"""

__version__ = "0.1.0"
