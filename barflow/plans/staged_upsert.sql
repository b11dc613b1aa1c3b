-- Going through stored tables changes nothing about the result.
{{merge_upsert}}
