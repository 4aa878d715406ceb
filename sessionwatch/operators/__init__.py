"""Relational building blocks: features, order statistics, evaluation, splits,
scaling, the scoring network, training, script interpretation and audits."""
