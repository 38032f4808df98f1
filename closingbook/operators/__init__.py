"""DataFrame operators over a panel: windows, joins, fills, scaling, profiling, splits."""
