-- uses: render_label_options, neighbour_context
SELECT post_id,
    concat_ws(repeat(chr(10), 2), format_options, content_options, strategy_options,
        concat('POST:', chr(10), post_text),
        concat('SIMILAR POSTS FROM SAME SOURCE:', chr(10), context)) AS prompt_body
FROM post_feed JOIN render_label_options USING (account_id) JOIN neighbour_context USING (post_id)
