"""Lazy DataFrame plans for the star schema: load rules, keys, measures and KPIs."""
