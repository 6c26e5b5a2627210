"""The modelled layers: staged tables, dimensions, facts and marts."""
