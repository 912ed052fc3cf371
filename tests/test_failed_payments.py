"""Failed payments and those that make them good come from one reading of the transactions."""

from walletscope.plans.payments import failed_payment_recovery


def test_transactions_are_merged_once(spark, sf_dir, capsys):
    failed_payment_recovery(spark, sf_dir).explain()
    # The rows of each year, and the ids of the load.
    assert capsys.readouterr().out.count("hashpartitioning(transaction_id") == 3
