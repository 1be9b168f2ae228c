"""tessera: retail and event-ticketing analytics on Spark DataFrames.

The library covers a music shop (products, orders, rentals, buy-ins of used
instruments) and an event-ticketing system (venues, events, price tiers,
accounts, purchases).  Everything is expressed as DataFrame plans so that
Catalyst prunes columns, pushes filters into the Parquet scans and picks join
strategies from runtime sizes.

Layout:

* ``tessera.schema``     declared tables: types, keys, rules, references, defaults
* ``tessera.sources``    typed Parquet reads and table sinks
* ``tessera.functions``  column expressions: exact decimal means, rule predicates
* ``tessera.operators``  table changes, integrity checks, surrogate keys,
                         normalization and reconciliation
* ``tessera.reports``    the shop and ticketing reports and derived values
* ``tessera.plans``      runnable jobs over a folder of tables
* ``tessera.streaming``  incremental totals over purchase and order-line streams
"""

__all__ = ["schema", "session"]
