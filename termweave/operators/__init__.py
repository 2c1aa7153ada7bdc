"""DataFrame operators: term tables, hierarchy, records, mappings, search, text matching."""
