"""Jobs that turn a crawl into language-model training data.

Every job takes the folder of tables (``documents``, ``pages``, ``labels``,
``benchmark``) and returns a DataFrame; the operators behind them take
DataFrames and can be used alone.
"""
