"""snaptrack: change tracking over dated snapshots of keyed reference data.

The library turns raw postal-code releases (an address register and two
gazetteers) into dated snapshots, merges the sources as of every date,
derives change events between consecutive snapshots, labels city-name
changes as real changes or technical noise, keeps a lifecycle summary per
code and builds the reports a data team publishes from them.

Every operator is a function from DataFrames to a DataFrame; only the
readers in ``snaptrack.sources`` and the jobs in ``snaptrack.plans`` touch
storage.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
