"""Plans over the warehouse: the load, the derived star and the reports."""
