coalesce(list_avg(list_transform(
    verdicts, lambda verdict, k: if(verdict, len(list_filter(verdicts[:k], lambda v: v)) / k, NULL))), 0)
