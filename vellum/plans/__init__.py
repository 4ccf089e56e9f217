"""The analyses, one function per question.

Every public function here takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` (Parquet files named after the tables) and returns a lazy
DataFrame. Jobs over landed price documents first build the versioned daily price
store from them (once per source version) and then read the store.
"""
