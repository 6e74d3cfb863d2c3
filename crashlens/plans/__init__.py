"""Jobs built from the operators: the ten analyses (``analyses``), their corrected
readings (``variants``), breakdowns, data-quality checks (``quality``), estimates, the
operators applied to the crash tables (``operator_uses``) and the batch report (``report``)."""
