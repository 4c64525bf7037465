"""DataFrame -> DataFrame operators for cohorts, baskets, itemsets and rules."""
